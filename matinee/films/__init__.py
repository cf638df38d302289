"""Film analytics: performance, description similarity and audiences."""
