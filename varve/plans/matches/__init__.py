"""Video game matches: bucketed storage, rankings and sort layouts."""
