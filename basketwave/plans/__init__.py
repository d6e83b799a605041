"""Jobs that compose operators over warehouse tables, from KPI runs to resumable report batches."""
