"""Trading analytics for signals, orders, executions, positions and P&L."""
