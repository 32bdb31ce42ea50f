"""DataFrame -> DataFrame operators: decoding, encoding and the analytics built on them."""
