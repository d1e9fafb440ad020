"""Reading ledgers and raw uploads, and writing reports and logs."""
