"""Generic DataFrame-to-DataFrame operators, independent of table names and the shop's schema."""
