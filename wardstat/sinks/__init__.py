"""Writers: report partitions, staged CSV, bulk loads, JDBC appends."""
