"""Reports over the star schema and runnable jobs over a folder of tables."""
