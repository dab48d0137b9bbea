"""Reading and writing the system's raw inputs and exports."""
