"""DataFrame transformations that take their inputs as arguments and do not publish any output."""
