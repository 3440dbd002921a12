"""The rental marketplace warehouse built from the operators, and its runnable jobs."""
