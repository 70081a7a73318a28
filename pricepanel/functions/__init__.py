"""Column expressions for dates, labels, prices and barcodes; all run inside the JVM."""
