from filmstrata.cli import main

raise SystemExit(main())
