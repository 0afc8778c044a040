"""Scalar column helpers: Python number rules, range tests and text formats."""
