"""Column expressions shared by the jobs. Arguments typed ``str`` are column names or Spark SQL expressions."""
