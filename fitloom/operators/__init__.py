"""Generic DataFrame operators, independent of specific tables or storage locations."""
