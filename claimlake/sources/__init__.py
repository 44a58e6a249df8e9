"""Readers: the lake's tables, archive members and delimited text inside them."""
