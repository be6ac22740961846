"""PageRank-based player rankings and evaluation reports."""
