"""Drive logs: steering angles, manifests and models that predict angles from camera frames."""
