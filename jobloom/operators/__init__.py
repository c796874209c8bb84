"""DataFrame operators that implement the steps of a job document. Each can also be called directly."""
