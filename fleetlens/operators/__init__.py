"""Batch operators.  Each takes a ``Tables`` bundle (or ``spark, folder``) and
parameters, and returns a lazy DataFrame."""
