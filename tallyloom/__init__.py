"""Key-based data loads, integrity checks, payroll and business reports on Apache Spark."""
