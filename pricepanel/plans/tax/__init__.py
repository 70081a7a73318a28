"""Sales tax reports: monthly tax status per product and its effect on prices."""
