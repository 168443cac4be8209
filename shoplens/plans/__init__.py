"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, folder)`` (plus optional parameters with
report defaults) and returns a lazy DataFrame; the caller decides the action.
"""
