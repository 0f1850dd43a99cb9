"""End-to-end plans: league models composed from landed tables, and runnable jobs."""
