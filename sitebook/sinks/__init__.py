"""Writers for exports and for the tables maintained by incremental jobs."""
