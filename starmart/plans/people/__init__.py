"""Director and actor analytics: careers, collaborations and the co-star graph."""
