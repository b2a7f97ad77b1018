"""DataFrame-to-DataFrame operators, usable on batch and (where noted) streaming input."""
