"""DataFrame transformations that turn HTML reports into settled trips and payroll sheets."""
