"""Graph algorithms over edge tables. Node IDs are strings; edges run from ``src`` to ``dst``."""
