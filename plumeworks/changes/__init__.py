"""Change data capture (CDC) jobs: current state, history and row-level changes."""
