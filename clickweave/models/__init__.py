"""Models trained on sessions, clicks and scores."""
