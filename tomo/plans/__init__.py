"""DataFrame-in, DataFrame-out plans for every bookstore job."""
