"""Jobs: each reads the tables of one folder and returns (or writes) a result."""
