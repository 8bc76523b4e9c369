"""Generic DataFrame operators: keys, columns and rules are arguments."""
