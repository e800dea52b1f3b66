"""Jobs that join order owners to the vehicles recorded for their orders."""
