"""Generic DataFrame operators, independent of crash data, that stay parallel under key skew."""
