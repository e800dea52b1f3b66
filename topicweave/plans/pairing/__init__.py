"""Jobs that join salaries to persons by name and audit the result."""
