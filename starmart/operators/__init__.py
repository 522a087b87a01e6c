"""Generic DataFrame operators, independent of the titles schema. Column names and rules are passed as arguments."""
