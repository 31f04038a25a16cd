"""What-if scenarios that forecast a driver's result for a given race and grid position."""
