"""Models trained on procurement data. A model that grows with the data stays a ``DataFrame``."""
