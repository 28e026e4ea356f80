"""NumPy steps that the corpus operators run inside tasks, each on a block of bounded size."""
