"""DataFrame-in, DataFrame-out operators; compose them with ``DataFrame.transform``."""
