"""Models trained on stored invoices. Each is saved and can be applied to other invoices later."""
