"""DataFrame transforms: per post, per window, rankings, labels and sketches."""
