"""The weekly jobs: the plan that wires the operators, the sinks and the runs that publish."""
