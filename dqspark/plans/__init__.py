"""Job plans: the staged feed frames, the daily pipeline and named queries."""
