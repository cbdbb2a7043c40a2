from patronage.cli import main

raise SystemExit(main())
