"""Writers for the wide table, the member snapshot and the catalog."""
