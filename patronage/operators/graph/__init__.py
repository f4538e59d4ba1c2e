"""Operators on undirected graphs, represented as distinct edges ``src, dst`` with ``src < dst``."""
