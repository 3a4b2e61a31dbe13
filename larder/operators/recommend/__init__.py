"""Batch recommenders that process all shoppers in one job and always exclude unsafe or expired products."""
