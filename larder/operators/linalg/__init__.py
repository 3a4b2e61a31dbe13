"""Distributed linear algebra for matrices too large for one machine in both dimensions."""
