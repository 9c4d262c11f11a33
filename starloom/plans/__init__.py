"""Jobs and reports for the three subject areas: listening, payments and border arrivals."""
