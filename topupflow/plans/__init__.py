"""End-to-end jobs composed from the operators, and entry points over a table folder."""
