"""Writers: layer tables, the partitioned reject log, and JDBC bulk loads."""
