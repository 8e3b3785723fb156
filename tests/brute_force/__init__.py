"""Brute-force reference implementations of the queries. They share no code with the library."""
