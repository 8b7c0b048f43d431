"""DataFrame transformations that implement the logic of each job."""
