"""Star builders of the three profiles, whole loads, incremental reloads, analytics and models."""
