"""Generic DataFrame operators, independent of the hospital domain and the storage layer."""
