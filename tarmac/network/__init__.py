"""The flight network as a graph: airports are its nodes and operated routes its edges."""
