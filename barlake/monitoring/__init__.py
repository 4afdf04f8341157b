"""Monitor the health of the nightly runs using their JSON quality reports."""
