"""vaultmart: a PySpark warehouse for retail JSON feeds.

Raw customer, order and inventory records are landed from JSON batch files,
staged into typed columns with hash keys, historised as Data Vault hubs, links
and satellites plus type 2 history, and aggregated into daily marts that are
refreshed incrementally with a look-back window.  Everything is expressed as
DataFrame transformations so that Catalyst plans the work and it scales out.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
