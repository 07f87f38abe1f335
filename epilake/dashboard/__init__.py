"""Dashboard metrics computed from the gold fact table and its views."""
