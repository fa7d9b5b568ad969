"""Approximate reports that use bounded-size sketches at the cost of a small, known error."""
