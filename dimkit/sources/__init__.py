"""Reading bronze extracts and the control table; storing and reading silver dimensions."""
