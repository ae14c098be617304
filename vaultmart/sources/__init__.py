"""Reading landed tables and files, and writing warehouse tables."""
