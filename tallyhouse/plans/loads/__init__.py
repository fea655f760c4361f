"""Load and export warehouse tables using their declared schemas."""
