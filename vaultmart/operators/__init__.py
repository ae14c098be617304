"""DataFrame -> DataFrame operators: staging, vault loaders, history, marts, checks."""
