"""Lazy DataFrame plans for the hospital tables and reports. This package performs no storage I/O."""
