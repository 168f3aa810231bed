"""Street and road scenes: label masks, manifests and semantic segmentation models."""
