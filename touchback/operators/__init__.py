"""DataFrame operators: league tables, transactions, analytics, payouts, schedules."""
